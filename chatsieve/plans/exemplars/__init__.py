"""Jobs that validate and expand the set of labelled exemplars."""
