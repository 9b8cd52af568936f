"""Sources: tables with declared schemas, directory trees, gzip objects and historical replays."""
