"""Plans that chain operators into the jobs a monitoring team runs."""
