"""Pure DataFrame operators; every join, group and window keys on user_id."""
