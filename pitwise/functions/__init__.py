"""Column-expression builders: aggregate registry, top-k, dates and text keys."""
