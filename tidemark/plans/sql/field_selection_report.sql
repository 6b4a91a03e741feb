-- The contract fields of each object, in contract order.
WITH contract(sf_object, feed, field_position, field_name) AS (
  VALUES
    ('Account', 'account_feed', 1, 'Id'),
    ('Account', 'account_feed', 2, 'Name'),
    ('Account', 'account_feed', 3, 'AccountNumber'),
    ('Account', 'account_feed', 4, 'Type'),
    ('Account', 'account_feed', 5, 'Industry'),
    ('Account', 'account_feed', 6, 'AnnualRevenue'),
    ('Account', 'account_feed', 7, 'NumberOfEmployees'),
    ('Account', 'account_feed', 8, 'Website'),
    ('Account', 'account_feed', 9, 'Phone'),
    ('Account', 'account_feed', 10, 'OwnerId'),
    ('Account', 'account_feed', 11, 'ParentId'),
    ('Account', 'account_feed', 12, 'BillingStreet'),
    ('Account', 'account_feed', 13, 'BillingCity'),
    ('Account', 'account_feed', 14, 'BillingState'),
    ('Account', 'account_feed', 15, 'BillingPostalCode'),
    ('Account', 'account_feed', 16, 'BillingCountry'),
    ('Account', 'account_feed', 17, 'ShippingStreet'),
    ('Account', 'account_feed', 18, 'ShippingCity'),
    ('Account', 'account_feed', 19, 'ShippingState'),
    ('Account', 'account_feed', 20, 'ShippingPostalCode'),
    ('Account', 'account_feed', 21, 'ShippingCountry'),
    ('Account', 'account_feed', 22, 'IsDeleted'),
    ('Account', 'account_feed', 23, 'CreatedDate'),
    ('Account', 'account_feed', 24, 'LastModifiedDate'),
    ('Account', 'account_feed', 25, 'SystemModstamp'),
    ('Account', 'account_feed', 26, 'CustomerPriority__c'),
    ('Account', 'account_feed', 27, 'SLA__c'),
    ('Account', 'account_feed', 28, 'Active__c'),
    ('Account', 'account_feed', 29, 'NumberofLocations__c'),
    ('Account', 'account_feed', 30, 'UpsellOpportunity__c'),
    ('Account', 'account_feed', 31, 'SLASerialNumber__c'),
    ('Account', 'account_feed', 32, 'SLAExpirationDate__c'),
    ('Contact', 'contact_feed', 1, 'Id'),
    ('Contact', 'contact_feed', 2, 'AccountId'),
    ('Contact', 'contact_feed', 3, 'FirstName'),
    ('Contact', 'contact_feed', 4, 'LastName'),
    ('Contact', 'contact_feed', 5, 'Name'),
    ('Contact', 'contact_feed', 6, 'Email'),
    ('Contact', 'contact_feed', 7, 'Phone'),
    ('Contact', 'contact_feed', 8, 'MobilePhone'),
    ('Contact', 'contact_feed', 9, 'Title'),
    ('Contact', 'contact_feed', 10, 'Department'),
    ('Contact', 'contact_feed', 11, 'LeadSource'),
    ('Contact', 'contact_feed', 12, 'MailingStreet'),
    ('Contact', 'contact_feed', 13, 'MailingCity'),
    ('Contact', 'contact_feed', 14, 'MailingState'),
    ('Contact', 'contact_feed', 15, 'MailingPostalCode'),
    ('Contact', 'contact_feed', 16, 'MailingCountry'),
    ('Contact', 'contact_feed', 17, 'OwnerId'),
    ('Contact', 'contact_feed', 18, 'IsDeleted'),
    ('Contact', 'contact_feed', 19, 'CreatedDate'),
    ('Contact', 'contact_feed', 20, 'LastModifiedDate'),
    ('Contact', 'contact_feed', 21, 'SystemModstamp'),
    ('Contact', 'contact_feed', 22, 'Level__c'),
    ('Contact', 'contact_feed', 23, 'Languages__c'),
    ('Opportunity', 'opportunity_feed', 1, 'Id'),
    ('Opportunity', 'opportunity_feed', 2, 'AccountId'),
    ('Opportunity', 'opportunity_feed', 3, 'Name'),
    ('Opportunity', 'opportunity_feed', 4, 'StageName'),
    ('Opportunity', 'opportunity_feed', 5, 'Amount'),
    ('Opportunity', 'opportunity_feed', 6, 'Probability'),
    ('Opportunity', 'opportunity_feed', 7, 'CloseDate'),
    ('Opportunity', 'opportunity_feed', 8, 'Type'),
    ('Opportunity', 'opportunity_feed', 9, 'ForecastCategoryName'),
    ('Opportunity', 'opportunity_feed', 10, 'IsClosed'),
    ('Opportunity', 'opportunity_feed', 11, 'IsWon'),
    ('Opportunity', 'opportunity_feed', 12, 'LeadSource'),
    ('Opportunity', 'opportunity_feed', 13, 'NextStep'),
    ('Opportunity', 'opportunity_feed', 14, 'CampaignId'),
    ('Opportunity', 'opportunity_feed', 15, 'OwnerId'),
    ('Opportunity', 'opportunity_feed', 16, 'CurrencyIsoCode'),
    ('Opportunity', 'opportunity_feed', 17, 'IsDeleted'),
    ('Opportunity', 'opportunity_feed', 18, 'CreatedDate'),
    ('Opportunity', 'opportunity_feed', 19, 'LastModifiedDate'),
    ('Opportunity', 'opportunity_feed', 20, 'SystemModstamp'),
    ('Opportunity', 'opportunity_feed', 21, 'DeliveryInstallationStatus__c'),
    ('Opportunity', 'opportunity_feed', 22, 'TrackingNumber__c'),
    ('Opportunity', 'opportunity_feed', 23, 'OrderNumber__c'),
    ('Opportunity', 'opportunity_feed', 24, 'CurrentGenerators__c'),
    ('Opportunity', 'opportunity_feed', 25, 'MainCompetitors__c')
)
SELECT c.sf_object, CAST(c.field_position AS INTEGER) AS field_position, c.field_name,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = c.feed AND i.column_name = c.field_name) AS selected
FROM contract c
