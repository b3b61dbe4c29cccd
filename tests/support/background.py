"""Run jobs concurrently, since each uses little more than one core on small tables."""

from concurrent.futures import ThreadPoolExecutor


def submit_selected_cases(request, test_func, action):
    """Map each ``name`` pytest selected for ``test_func`` to a future of ``action(name)``."""
    cases = (item for item in request.session.items if item.function is test_func)
    with ThreadPoolExecutor(max_workers=5) as pool:
        names = (case.callspec.params["name"] for case in cases)
        return {name: pool.submit(action, name) for name in dict.fromkeys(names)}
