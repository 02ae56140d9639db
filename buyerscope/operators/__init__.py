"""DataFrame transformations used to build the segmentation jobs."""
