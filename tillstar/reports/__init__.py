"""Sales reports over the loaded star schema."""
