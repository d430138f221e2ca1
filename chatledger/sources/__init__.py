"""Raw-table readers, export-file decoders and catalog writes."""
