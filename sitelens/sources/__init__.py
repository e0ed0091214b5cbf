"""Sources: delimited files, named tables and the message log."""
