"""Jobs that match messages to exemplars by weighted word overlap."""
