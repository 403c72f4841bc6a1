"""Jobs that read the standard incident tables from a folder and run one operator each."""
