"""Table schemas, snapshot and landing-folder readers, and the committed log store."""
