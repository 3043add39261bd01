"""Load, repair, refresh and audit the published summary, and track its history."""
