"""Jobs for resident address registrations."""
