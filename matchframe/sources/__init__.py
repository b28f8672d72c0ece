"""Table readers with explicit schemas, and the file formats jobs write."""
