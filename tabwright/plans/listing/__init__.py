"""Used-car price prediction from adverts."""
