from tickertalk.cli import main

main()
