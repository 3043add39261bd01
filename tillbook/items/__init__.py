"""Item catalogue history, reconstructed from the snapshots staged by earlier runs."""
