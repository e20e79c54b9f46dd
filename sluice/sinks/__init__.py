"""Writers: warehouse tables, lake folders, file copies and the document store."""
