"""Clickstream analytics: visits, navigation, audience and campaigns."""
