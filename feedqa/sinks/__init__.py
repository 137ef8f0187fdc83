"""Writers: single-file and per-key deliveries, delimiter conversion and archive copies."""
