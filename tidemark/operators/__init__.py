"""Generic DataFrame operators, free of any CRM field names."""
