"""Sources: feed tables, landing files, message topics."""
