"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefixes."""
