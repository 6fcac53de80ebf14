"""Sources: tables, landing archives and loose member files."""
