"""Models trained on historical documents: rejection risk, expense categories, demand and traveller segments."""
