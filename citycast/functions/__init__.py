"""Column functions: text cleanup, epoch rendering, typed JSON access and sink casts."""
