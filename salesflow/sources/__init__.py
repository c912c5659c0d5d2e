"""Readers for warehouse tables, the paged sales API and landed JSON trees."""
