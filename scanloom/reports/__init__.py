"""DataFrame functions that report on the catalog, text archive, languages and routing log."""
