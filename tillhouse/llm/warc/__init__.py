"""Web archives: writing pages as WARC files, and merging their indexes into capture histories."""
