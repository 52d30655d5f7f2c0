"""Income classification on census records using k-nearest neighbours (k-NN)."""
