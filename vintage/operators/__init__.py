"""DataFrame -> DataFrame operators over entity x period x snapshot tables."""
