"""Weekly demand and sales reports."""
