"""The retail star schema: sale lines joined to their dimensions, and their daily summary."""
