"""Clustering and classification: Spark caches and partitions rows, and tasks do the matrix math.

Spark ML lacks ReLU networks, mini-batch gradient descent with early stopping and k-means with
custom initial centroids, and it fits each model in a separate series of jobs. Here all models in a
hyperparameter search are trained together, so hundreds of fits share each pass over the data.
"""
