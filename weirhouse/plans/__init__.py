"""Declarative configuration: transformation specs, merge files and the control sheets that define streams."""
