"""Jobs that turn matches into moderation decisions and review tasks."""
