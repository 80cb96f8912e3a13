"""Natural-language queries in Spanish about advances and expenses, with validation of the SQL that answers them."""
