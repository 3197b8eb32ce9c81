"""Reports on the score panel, products and payment lines.

``panel`` arguments take the output of ``customer_panel`` or ``stored_panel``; ``lines`` arguments take the output of
``payment_lines``.
"""
