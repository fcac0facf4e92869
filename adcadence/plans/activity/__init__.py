"""The user activity dimension and related login, play and challenge analyses."""
