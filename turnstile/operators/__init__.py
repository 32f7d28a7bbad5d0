"""DataFrame-to-DataFrame operators. None pulls table rows to the driver; a few read one scalar, such as the greatest existing id."""
