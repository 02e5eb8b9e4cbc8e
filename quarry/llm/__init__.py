"""Operators for preparing language-model training text: one module each.

``queries`` holds the ready-made jobs over a folder of tables.  Nothing else in
the library depends on this subpackage.
"""
