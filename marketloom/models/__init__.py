"""The staging views and the marts built on them."""
