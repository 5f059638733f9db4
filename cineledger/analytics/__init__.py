"""Reports and analytics over the stored catalog and the film update feed."""
