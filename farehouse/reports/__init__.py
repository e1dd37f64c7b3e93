"""Dashboard tables computed from fact rows."""
