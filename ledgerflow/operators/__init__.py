"""DataFrame-to-DataFrame transformations: legs, versions, marts, Form 101, checks."""
