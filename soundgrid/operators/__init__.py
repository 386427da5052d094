"""DataFrame -> DataFrame operators over reading tables."""
