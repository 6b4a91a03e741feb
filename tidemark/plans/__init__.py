"""CRM models, checks, analytics and jobs composed from the operators."""
