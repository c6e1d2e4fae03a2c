"""Starting points for new analyses: one small example query per SQL construct.

Each recipe shows how to write the construct with this library so that it stays exact on dirty data
and avoids skew on large tables. Recipes take the same arguments as analyses and run the same way.
"""
