"""Jobs that fit models to exemplars, verdicts and message vectors."""
