"""Jobs that incrementally update stored tables as data arrives. They follow the conventions of ``plans``."""
