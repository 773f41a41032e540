"""DataFrame transformations. They pass unknown columns through, so they can be chained with `DataFrame.transform`."""
