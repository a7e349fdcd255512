"""The warehouse data model and the loaders that keep its tables up to date."""
