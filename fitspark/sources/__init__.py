"""Sources: payload documents, CSV drop folders, the published sheet and the store."""
