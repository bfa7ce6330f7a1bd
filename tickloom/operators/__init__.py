"""DataFrame transformations. They know nothing about paths or stored tables.

Most are lazy. Those that read an intermediate result several times checkpoint it, and so run jobs when called.
"""
