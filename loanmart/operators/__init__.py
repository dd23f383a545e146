"""The mart's DataFrame transformations, independent of storage paths and layers."""
