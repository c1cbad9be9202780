"""DataFrame transformations for the study pipeline, composable with `DataFrame.transform`."""
