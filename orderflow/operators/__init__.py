"""DataFrame operators of the order service, each a plain function."""
