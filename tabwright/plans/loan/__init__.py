"""Small-business loan default prediction and scoring of new applications."""
