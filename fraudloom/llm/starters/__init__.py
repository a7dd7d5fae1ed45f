"""Synthetic training data for bootstrapping the models until a team has labelled data of its own."""
