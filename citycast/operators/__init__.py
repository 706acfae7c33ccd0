"""DataFrame operators over responses, documents, listings and lookups."""
