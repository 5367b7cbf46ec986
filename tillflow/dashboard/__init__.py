"""Dashboard panels, status check and continuous refresh."""
