"""Typed readers, validators and writers for the cell catalog and the traces."""
