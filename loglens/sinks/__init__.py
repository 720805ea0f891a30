"""Writers of reports, status-volume text and streaming outputs."""
