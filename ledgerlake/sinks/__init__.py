"""Writers: fiscal-year-partitioned silver, the dropped-column manifest and
versioned state snapshots."""
