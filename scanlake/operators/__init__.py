"""DataFrame -> DataFrame operators over bronze, instance and series tables."""
