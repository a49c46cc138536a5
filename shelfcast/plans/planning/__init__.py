"""Views for planners and buyers."""
