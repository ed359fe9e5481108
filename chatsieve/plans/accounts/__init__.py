"""Jobs that analyze the accounts sending suspicious texts."""
