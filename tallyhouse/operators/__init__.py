"""DataFrame-to-DataFrame transformations, independent of input and output paths.

In this package, a raw DataFrame holds returns whose twelve fields are still unparsed strings, and
a classified DataFrame is the output of ``validation.classify_returns``.
"""
